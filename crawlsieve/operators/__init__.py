"""DataFrame-to-DataFrame transformations. None of them take storage paths."""
