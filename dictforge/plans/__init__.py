"""Jobs of (spark, base_dir, ...) that read a folder of tables and run operators."""
