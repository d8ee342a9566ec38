"""DataFrame -> DataFrame transforms; each works on all traces at once."""
