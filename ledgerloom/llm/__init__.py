"""Preparation of language-model training text: cleaning, de-duplication,
mixing, packing and archiving of document tables, as Spark jobs."""
