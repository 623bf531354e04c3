"""DataFrame -> DataFrame building blocks that stay distributed under skew."""
