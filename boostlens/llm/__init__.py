"""Operations on text corpora: deduplication, filtering, extraction, mixing, sharding."""
