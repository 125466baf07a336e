"""DataFrame-to-DataFrame transformations: decoding, lateness, window folds, diagnostics and log upkeep."""
