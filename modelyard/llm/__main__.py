from modelyard.cli import main
from modelyard.llm import jobs

main(jobs={name: getattr(jobs, name) for name in jobs.__all__})
