"""Table loaders, message decoders and log parsers."""
