"""Writers of the raw lake and its run manifest."""
