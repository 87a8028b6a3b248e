"""Order lifecycle: approval, preparation, delivery and cancellation."""
