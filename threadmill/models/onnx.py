"""Run an ONNX sentence embedding model inside Spark tasks. Requires ``onnxruntime`` and ``tokenizers``."""

from __future__ import annotations

import numpy as np

from threadmill.models.embedders import Encoder, ModelEmbedder

_WINDOWS_PER_BATCH = 32


def onnx_embedder(
    name: str, model_path: str, tokenizer_path: str, width: int, window: int = 512
) -> ModelEmbedder:
    """Create an embedder that mean-pools the token embeddings in the model's first output.

    Texts longer than ``window`` tokens are split into multiple windows rather than truncated. Both files must be
    readable on the executors, for example via ``spark-submit --files``.
    """

    def load_encoder() -> Encoder:
        import onnxruntime
        import tokenizers

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        model = onnxruntime.InferenceSession(model_path, options)
        tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path)
        tokenizer.no_padding()
        tokenizer.no_truncation()

        def tokenize_windows(text: str) -> list[list[int]]:
            encoded = tokenizer.encode(text, add_special_tokens=False)
            encoded.truncate(window - tokenizer.num_special_tokens_to_add(False))
            first_window = tokenizer.post_process(encoded)
            return [
                encoding.ids
                for encoding in (first_window, *first_window.overflowing)
                if encoding.ids
            ]

        def encode(texts: list[str]) -> np.ndarray:
            windows = [
                (row, ids)
                for row, text in enumerate(texts)
                for ids in tokenize_windows(text)
            ]
            windows.sort(key=lambda item: len(item[1]))
            sums = np.zeros((len(texts), width))
            token_counts = np.zeros(len(texts))
            for start in range(0, len(windows), _WINDOWS_PER_BATCH):
                rows, id_lists = zip(*windows[start : start + _WINDOWS_PER_BATCH])
                lengths = np.array([len(ids) for ids in id_lists])
                mask = np.arange(lengths.max()) < lengths[:, None]
                ids = np.zeros(mask.shape, np.int64)
                ids[mask] = np.concatenate(id_lists)
                inputs = {
                    "input_ids": ids,
                    "attention_mask": mask.astype(np.int64),
                    "token_type_ids": ids * 0,
                }
                hidden_states = model.run(
                    None, {spec.name: inputs[spec.name] for spec in model.get_inputs()}
                )[0]
                np.add.at(
                    sums, list(rows), (hidden_states * mask[:, :, None]).sum(axis=1)
                )
                np.add.at(token_counts, list(rows), lengths)
            return sums / np.maximum(token_counts, 1)[:, None]

        return encode

    return ModelEmbedder(name, width, load_encoder)
