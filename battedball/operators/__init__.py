"""DataFrame-to-DataFrame transformations; none of them publishes output."""
