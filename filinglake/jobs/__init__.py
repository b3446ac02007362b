"""Batch jobs that read from and write to a lake. An interrupted job can be rerun without duplicating writes."""
