import os

import dosewise

# Python workers import the operators, so they need the library on their path too.
root = os.path.dirname(os.path.dirname(os.path.abspath(dosewise.__file__)))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [root, os.environ.get("PYTHONPATH", "")]))
