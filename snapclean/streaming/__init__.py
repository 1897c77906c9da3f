"""Structured Streaming versions of the jobs: every rule is the same column expression the
batch jobs use, so a stream and a batch over the same files give the same rows."""
