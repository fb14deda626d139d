"""Tourism analytics on Spark: curated bookings, reviews and weather, and derived datasets."""

__version__ = "0.1.0"
