"""Reports, subsets and reshaped tables derived from landed data."""
