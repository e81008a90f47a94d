"""Operators that prepare text and embeddings for LLM training. The rest of the library doesn't depend on them."""

from skyledger.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
