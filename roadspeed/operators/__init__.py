"""DataFrame-to-DataFrame steps of the segment job and its side outputs."""
