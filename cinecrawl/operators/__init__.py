"""DataFrame-to-DataFrame jobs: pages, titles, listings, people, scores, catalog, graphs, reports."""
