"""Default settings. Each can be overridden through job arguments."""

# Chunking; all lengths are in Unicode code points.
CHUNK_SIZE = 300
CHUNK_OVERLAP = 0
SEPARATOR = "\n\n"
MERGE_TOLERANCE = 100

# Embedding.
DIMENSION = 384
HOSTED_MODEL = "text-embedding-3-small"
MAX_CONCURRENT_REQUESTS = 10

# Search.
TOP_K = 5
NUM_LISTS = 15
NUM_PROBES = 10
SIMILARITY_DECIMALS = 9
SCORE_DECIMALS = 3
