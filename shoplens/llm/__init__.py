"""Preparation of text corpora for language models, as Spark jobs over documents and web pages."""
