"""Operators for preparing large text corpora: filtering, near duplicates, mixing, sharding,
chat formatting, tokenisation and vector search, each a set of Spark jobs over DataFrames."""
