"""Operators Spark lacks, built from its DataFrame API: distributed ranking, size-checked joins, month spines and exact order statistics."""
