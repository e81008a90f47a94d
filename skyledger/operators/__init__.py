"""DataFrame transforms that are independent of input and output locations, though some use scratch files."""
