"""Operators that prepare text corpora for language model training. The rest of the library does not depend on them."""
