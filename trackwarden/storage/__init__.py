"""Storage layer: the warehouse and the cluster's shared scratch folder."""
