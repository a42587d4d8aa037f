"""Reports on job output datasets, implemented as DataFrame transformations.

Parameters are named after their input datasets: `validated`, `valid` and `enriched` events, the
staged `schedule`, `programs` and `snapshots`, and `attributed` events from
`channels.attribute_channels`.
"""
