"""DataFrame -> DataFrame building blocks shared by batch jobs and the streaming ingest."""
