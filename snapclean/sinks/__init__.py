"""Writers: CSV in both dialects, partitioned processed tables and snapshot landing."""
