"""DataFrame transforms shared by the batch jobs, streaming jobs and analyses."""
