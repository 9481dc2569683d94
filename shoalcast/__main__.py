"""Run a job: `python -m shoalcast --help`, or pass this file to spark-submit."""

from shoalcast.cli import main

if __name__ == "__main__":
    main()
