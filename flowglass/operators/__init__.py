"""DataFrame-to-DataFrame transformations, usable on their own or through ``DataFrame.transform``."""
