"""Early stopping based on validation loss."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass
class EarlyStopping:
    """Tracks the best step and signals a stop when patience or the step limit is exhausted."""

    most_steps: int
    least_gain: float
    patience: int = 5
    steps: int = 0
    kept_step: int = 0
    kept_loss: float = 0.0

    def record(self, loss: float) -> bool:
        """Record one step's loss and return whether it counts as the new best."""
        self.steps += 1
        improved = self.steps == 1 or loss <= self.kept_loss - self.least_gain
        if improved:
            self.kept_step, self.kept_loss = self.steps, float(loss)
        return bool(improved)

    @property
    def done(self) -> bool:
        return (
            self.steps - self.kept_step >= self.patience
            or self.steps >= self.most_steps
        )
