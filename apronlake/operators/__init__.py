"""DataFrame-to-DataFrame transformations. Stateless ones support both batch and streaming."""
