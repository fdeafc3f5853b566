"""Jobs that wire operators to the raw tables of a folder."""
