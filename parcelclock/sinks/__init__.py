"""Table writers: full and partition overwrites, upserts, resumable staging and file compaction."""
