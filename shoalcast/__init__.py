"""Fish-density forecasting on Spark: feed cleaning, features, boosted trees and drift tests."""

__version__ = "0.1.0"
