"""Jaccard similarity join and near-duplicate removal for documents, based on word n-grams."""

from peakpay.llm.similarity.join import drop_near_duplicates, jaccard_join
from peakpay.llm.similarity.settings import JoinSettings

__all__ = ["JoinSettings", "drop_near_duplicates", "jaccard_join"]
