"""DataFrame-to-DataFrame transformations. Operators that iterate or reuse an expensive result stage it."""
