"""Listening analytics on Spark: catalog preparation, clustering, title
matching, taste scoring, listener documents and year-in-review stories."""

__version__ = "0.1.0"
