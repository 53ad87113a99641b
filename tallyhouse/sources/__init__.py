"""Storage I/O: dated snapshots, raw CSV folders, manifests and the data lake layout."""
