"""DataFrame transformations that modify no tables and can be chained with ``DataFrame.transform``."""
