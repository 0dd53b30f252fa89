"""Play log maintenance: compaction and merging of other feeds."""
