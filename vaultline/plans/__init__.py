"""The customer/order warehouse assembled from the generic operators, and its jobs."""
