"""DataFrame-to-DataFrame operators over the order table and its feeds."""
