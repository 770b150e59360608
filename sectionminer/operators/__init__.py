"""DataFrame transformations that take no file paths and can be chained with ``DataFrame.transform``."""
