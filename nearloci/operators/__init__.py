"""DataFrame transformations for the analysis. They can be chained with ``transform`` and do not write results."""
