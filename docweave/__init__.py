"""docweave: turn folders of documents into searchable tables on Apache Spark.

Files are ingested in batch or as a stream, fingerprinted and typed (bronze),
converted and parsed (silver), flattened into cleaned text items with stable
keys (gold), kept in sync with a vector index, and searched for whole tables of
questions.  Every step is a DataFrame transformation; see README.md.
"""

__version__ = "0.1.0"
