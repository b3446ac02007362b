"""Operators that turn a raw corpus into LLM training data. The rest of the library does not depend on them."""
