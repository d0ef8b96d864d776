"""Source extracts, declared schemas and the versioned warehouse folder."""
