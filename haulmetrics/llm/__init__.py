"""Training-data operators over document and embedding tables, one module each, with general interfaces."""
