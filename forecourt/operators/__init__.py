"""DataFrame transforms that parse crawled pages into cards, build card tables and maintain the advert registry."""
