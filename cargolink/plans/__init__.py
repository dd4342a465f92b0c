"""DataFrame transformations that reconcile bills with ship movements."""
