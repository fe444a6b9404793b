"""Multi-step jobs: publishing, batch loads, maintenance and the end-to-end load."""
