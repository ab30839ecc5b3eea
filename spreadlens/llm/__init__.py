"""Preparation of web text for training language models: filters,
extraction, archives, tokenization and duplicate removal as Spark jobs."""
