"""End-to-end flows over stored layers, and the named jobs that run each
query over the input tables of a data folder."""
