"""Preparing text corpora for language-model training: cleaning, removing
repeats, scoring and mixing documents, each as one Spark job."""
