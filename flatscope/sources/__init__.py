"""Raw input sources and the readers that parse their documents into typed rows."""
