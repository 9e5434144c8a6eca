"""DataFrame transformations: the allocation calculation and its supporting operators."""
