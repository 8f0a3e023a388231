"""Preparing text corpora for language models: scoring, formatting,
de-duplication, tokenizing and packing, each as a Spark job."""
