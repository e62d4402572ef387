"""Business logic as DataFrame transformations. These functions do not read sources or write outputs."""
