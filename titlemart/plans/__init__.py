"""Jobs over the dumps, each a function (spark, base_dir) -> DataFrame."""
