"""The live job on Structured Streaming: topic folder in, segment table and side outputs out."""
