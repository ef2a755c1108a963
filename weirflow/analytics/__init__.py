"""Reports over typed transactions and blocks, implemented as DataFrame transformations."""
