"""marquee: film box-office analytics on Apache Spark.

The package cleans raw film catalogues, converts money across currencies and
years, derives seasonal, genre and career-history features for cast and crew,
trains and evaluates revenue models with Spark ML, and forecasts the gross of
whole tables of unreleased films.  Every job is a DataFrame plan that Spark
partitions and shuffles; nothing passes whole through the driver.
"""

__version__ = "0.1.0"
