"""The metric jobs. Each public function takes (spark, base_dir[, cfg]) and
returns a lazy DataFrame; nothing is collected to the Spark driver."""
