"""DataFrame-to-DataFrame operators over the lake, warehouse and marts."""
