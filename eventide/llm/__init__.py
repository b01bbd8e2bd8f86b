"""Preparation of text corpora for language-model training: copies, shared passages, page text,
languages, quality, toxicity, sharding and tokenisation, each as a distributed Spark job."""
